"""Preparation of text corpora for training language models.

Operators over whole tables of documents, embeddings and conversations:
mixing sources (`mixing`), packing into sequences (`packing`, and
`balanced_packing` for even attention costs), openings that conversations share
(`prefix_trie`), spelling variants (`spelling`), exact nearest neighbours (`nearest`), near-duplicate vectors (`vector_groups`) and texts
(`shingle_join`), toxicity (`toxicity`) and quality (`quality`) models, secret
scans (`secret_scan`), tool-call linking (`tool_calls`) and token files
(`token_files`).  `jobs` holds the named jobs over a folder of tables.
"""
