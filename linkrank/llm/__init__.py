"""Preparing text corpora for language-model training: quality filtering,
de-duplication, decontamination, source mixing, sharding, and the models and
searches that support them. Nothing else in the library depends on it."""
