"""Text corpus preparation for language-model training: archives, filtering, deduplication, scoring and tokenisation.

Nothing else in barflow imports this subpackage. ``barflow.llm.jobs`` has a ready-made job for every operator.
"""
