"""shoplake: Spark jobs for an online shop's data lake.

Daily CSV extracts of users, products and orders are typed, cleaned and joined
into an order fact table; raw click messages from a topic are decoded, parsed,
deduplicated and counted in event-time windows, in batch and as Structured
Streaming queries; results are conformed to table contracts and loaded into
file tables, JDBC databases or any Spark connector with restart-safe writes.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
