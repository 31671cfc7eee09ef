"""DataFrame -> DataFrame operators of the behaviour-log warehouse.

clean      filters, local day, dedup and the detail population
metrics    totals, funnels, conversion, daily figures, categories and items
rfm        recency / frequency metrics, exact distributed quintiles, segments
quality    the twelve checks, the gate, its report and the enforce step
lines      per-line parsing of landed CSV, rejects and per-file summaries
late       late-event profiles, impact, merge and repeated-key repair
reconcile  comparing one or several figures from two derivations
history    analysis of stored gate reports
approx     approximate distinct counts and quantiles
"""
