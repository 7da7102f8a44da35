"""Text corpus preprocessing for language model training.

=====================  ==========================================================================
``mixing``             interleave sources to target weights with a Pfair schedule
``quality_rules``      compute quality heuristics and weight hashed n-grams against reference text
``kneser_ney``         filter documents by perplexity under a model of reference text
``bpe``                encode and decode with a byte-level BPE vocabulary
``repeats``            remove long duplicate substrings
``jaccard``            join documents by word shingle similarity and cluster near duplicates
``top_k``              run exact top-k inner product search
``automaton``          score documents with an n-gram model trained on the corpus itself
``pii``                detect and redact personally identifiable information
``language``           train and apply a language identification model
=====================  ==========================================================================

``queries`` applies each module to the tables in a data directory. Documents have at least the columns
``doc_id`` and ``text``. The rest of the library does not depend on this package.
"""
