"""Operators that prepare text, pages, chats and embeddings for language-model training."""
