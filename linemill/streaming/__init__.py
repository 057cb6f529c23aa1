"""Structured Streaming jobs: traffic log ingestion and totals (``flows``), word
counts (``texts``) and continuous small-file packing (``packs``), all writing
to tables that a restarted query neither skips nor double counts
(``tables``)."""
