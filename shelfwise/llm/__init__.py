"""Text corpus preparation for language model training.

Cleaning is handled by ``quality``, ``near_dedup``, ``embedding_dedup``, ``secret_scan`` and
``license_scan``; sampling and ordering by ``mixing`` and ``sharding``; output by ``byte_bpe``,
``token_files`` and ``warc``. ``jobs`` runs each of them on a directory of tables.

Documents are rows with an integer ``doc_id``, a ``text`` and, where required, a ``source``.
"""
