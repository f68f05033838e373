"""Operators that prepare text corpora for language-model training."""

from quarry.runtime import ship_with_tasks

ship_with_tasks(__name__)
