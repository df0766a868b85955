"""Operators for preparing language-model training text: language ID, exact and near
deduplication, quality and host filters, mixing, tokenising, chat formatting and archives."""
