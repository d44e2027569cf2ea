"""Operators for preparing text corpora: quality rules, language-model scores,
decontamination, packing, archives, de-duplication, secret scans, URL filters and sharding."""
