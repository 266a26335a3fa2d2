"""Text corpus preparation for language-model training: cleaning, deduplication, decontamination and packing.

Nothing else in ebbtide depends on this package. Its operators share these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and invalid UTF-8 bytes are
  decoded as U+FFFD. Texts are never truncated, regardless of length.
* An operator that adds columns overwrites existing columns of the same name and preserves all others.
* Empty input produces an empty result with the usual schema.
"""
