"""Preparation of language-model training corpora: filters, duplicates, leaks, tokens, packing, archives.

Nothing outside this package imports it. Python workers import it, so ship the package
to a cluster with ``--py-files`` or install it there.
"""
