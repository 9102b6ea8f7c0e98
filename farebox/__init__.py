"""farebox: governed batch analytics for taxi trips and zone master data on Apache Spark.

The library types, cleans and enriches trip records against zone master data,
measures their quality, and keeps type-2 slowly changing zone histories, both
as a bulk snapshot refresh and as a governed command log with approvals,
rollbacks and an audit trail.  Every operator is a DataFrame transformation;
jobs that write live in :mod:`farebox.plans`, streaming variants in
:mod:`farebox.streaming`.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming"]
