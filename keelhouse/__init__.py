"""keelhouse: a Spark-native loader and checker for an effective-dated CRM warehouse.

The library turns landed CRM record extracts into typed warehouse tables, keeps
type-2 (effective-dated) history for the versioned entities, refreshes the
snapshot tables, and answers the point-in-time, inventory, reconciliation and
data-quality questions a warehouse team asks of that history.

Layout:
    functions/   column expressions (dates, rendering, predicates)
    sources/     declared schemas, scans and sinks
    operators/   DataFrame -> DataFrame building blocks (conform, filters,
                 joins, history, metrics, quality)
    plans/       named jobs that read tables, compose operators and write
    streaming/   Structured Streaming versions of the daily jobs
"""

__version__ = "0.1.0"
