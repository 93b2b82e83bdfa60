"""ledgerloom: a PySpark engine for a historically accurate payments warehouse.

Landed (bronze) tables are typed and deduplicated into silver views, tracked as
type 2 histories, joined point-in-time into a star schema, summarised into
marts, and checked for quality; ingestion bookkeeping (quarantine, watermarks,
reconciliation, run logs) is expressed as DataFrame operators as well.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
