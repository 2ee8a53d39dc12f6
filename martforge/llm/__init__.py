"""Operators that prepare training data for language models: documents, pages, chats and vectors."""
