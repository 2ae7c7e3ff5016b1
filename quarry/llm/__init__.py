"""Preparing training text: near copies, repeats, toxicity, secrets, tokens and archives."""
