"""shoplog: behaviour-log analytics on Spark.

Reads raw e-commerce behaviour events (view, cart, favourite, purchase),
cleans and deduplicates them into a day-partitioned detail table, and builds
funnels, daily dashboards, per-user counts, category rankings and RFM segments,
guarded by a data-quality gate. Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions.
"""

from shoplog.config import BusinessWindow, DEFAULT_WINDOW, EVENT_KEY, KNOWN_BEHAVIORS

__all__ = ["BusinessWindow", "DEFAULT_WINDOW", "EVENT_KEY", "KNOWN_BEHAVIORS"]
