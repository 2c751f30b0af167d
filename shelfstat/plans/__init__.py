"""Reports, follow-ups and jobs: one function per query over the source tables."""
