"""Reusable DataFrame operators.

``traffic`` (log parsing, per-phone and per-route totals), ``orders`` (order
lines and their rankings), ``words`` (tokens, counts, indexes, line numbers,
duplicate files), ``ordering`` (distributed numbering, top-n, top-k per
group), ``graph`` (shared friends, recommendations, components, distances),
``sketches`` (distinct counts, quantiles, heavy hitters), ``clustering``
(usage profiles), ``smallfiles`` (packing and file lines) and
``totals_table`` (a per-phone totals table merged load by load).
"""
