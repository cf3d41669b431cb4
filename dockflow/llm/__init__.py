"""Preparation of training text: filtering, de-duplication, decontamination,
formatting and packing of document corpora.

Nothing else in the package depends on this subpackage.
"""
