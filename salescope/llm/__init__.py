"""Preparation of text corpora for language-model training.

Near-duplicate removal, quality rules, secret scanning, benchmark decontamination,
sharding, tokenisation, packing, token files, web archives, toxicity scoring, token
alignment, dataset manifests and language identification, each
a Spark job over tables of documents or pages. Nothing outside this package imports it.
"""
