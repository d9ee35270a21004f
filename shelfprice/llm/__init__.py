"""Operators that prepare text corpora for language-model training: cleaning,
deduplication, decontamination, scoring, packing and sharding."""
