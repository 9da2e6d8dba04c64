"""shelfmark: sales analytics for a wholesale distributor's star schema, on Spark.

The package turns raw ERP extracts (sales reps, shops, products, holidays,
order header versions and order lines) into a clean star and runs the
analyses a commercial team asks for: data-quality audits, monthly KPIs,
rankings, Pareto/ABC, RFM, cohorts, alerts, market basket and a stored
customer profile.  Every analysis is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans it and the
work is spread over the cluster.
"""

from shelfmark.sources.star import Star

__all__ = ["Star"]
