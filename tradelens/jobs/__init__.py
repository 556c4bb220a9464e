"""Load jobs: dated snapshots, daily refresh, backfill and resume, publishing."""
