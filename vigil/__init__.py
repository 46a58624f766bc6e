"""vigil: model monitoring and governance on Spark.

Every operator is a DataFrame-in, DataFrame-out function over a prediction log and
its companion tables (outcomes, tenants, audits, alerts, snapshots, registry events,
regulations). One job answers for every tenant and model at once.

Packages:

* ``vigil.functions``  column expressions shared by operators (rounding, JSON, bands, KS).
* ``vigil.sources``    readers, ingest, outcome attachment, exports, retention and sinks.
* ``vigil.operators``  the monitoring computations: activity, performance, fairness,
  drift, quality, compliance, alerts, registry, models and explanations.
* ``vigil.plans``      end-to-end jobs that read a data folder and return a result table.
* ``vigil.streaming``  Structured Streaming versions of ingest, metering and counters.
"""

AS_OF = "2026-01-01 00:00:00"
