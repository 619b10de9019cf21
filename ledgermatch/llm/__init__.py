"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, decontamination, language identification, scoring, tokenising and chat
formatting. Each module holds one operator; ``queries`` applies them to tables."""
