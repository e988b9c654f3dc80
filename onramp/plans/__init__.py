"""End-to-end jobs: splitting deliveries, the weekly report, incremental
merges and ingests, and the runnable entry points over a data folder."""
