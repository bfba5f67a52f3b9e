"""Preparation of text corpora: identification, filters, repeats, licences, tokens and chats."""
