"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Both may contain nulls or
duplicates. Operators read only the columns they specify, so other columns can have any name.

====================  ==========================================================================
``language_id``       Detect each text's language using hyperdimensional n-gram profiles
``exact_dedup``       Group exact duplicates by their sequences of content-defined chunks
``simhash``           Group near-duplicates by bit-sliced comparison of SimHash fingerprints
``substring_dedup``   Remove repeats of earlier passages using a per-shard FM-index
``search``            Run exact BM25 top-k search with block-max WAND
``mixing``            Resample sources to target weights with the cube method
``sharding``          Shuffle uniformly into shards of exactly equal size
``bpe``               Encode and decode byte-level BPE
``token_store``       Write and read token IDs, compressed per document with a shared dictionary
``chat``              Format conversations with a reversible template and a loss mask
``ngram_scoring``     Score texts with an ``ngram_model`` stored as sharded Elias-Fano tries
``divergence``        Compare term distributions of each language's sources, shuffling digests
``alignment``         Align the tokens of two tokenizers by byte overlap
====================  ==========================================================================
"""
