"""Operators that prepare text corpora for language-model training.

    sharding         -- extendible hashing of documents into shards of bounded size
    quality          -- document quality rules with thresholds learned per language and source
    packing          -- token pieces and best-fit packing into fixed-length sequences
    decontamination  -- benchmark passages found inside documents
    reputation       -- web host reputation shrunk from host to domain to suffix
    wordpiece        -- token counts by longest match, without building the pieces
    toxicity         -- clause grammar over weighted word patterns
    warc             -- Zstandard-compressed web archives, written and read back
    maxent           -- hashed maximum-entropy language model
    near_duplicates  -- classes of near-identical texts by weighted sampling
    jobs             -- each operator applied to a folder of tables
"""
