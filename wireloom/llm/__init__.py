"""Prepare text corpora for language-model training: filter, deduplicate, format and pack."""

from wireloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
