"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface and, at its end, the report that
applies it to whole tables of a source folder:

* ``quality_model``    – subword-embedding quality classifier;
* ``order_minhash``    – near-duplicate classes by order min-hash and banded alignment;
* ``block_names``      – exact duplicates by collision-free block naming;
* ``repeated_spans``   – removal of long word spans repeated from earlier documents;
* ``template_overlap`` – benchmark questions found again, re-parameterised ones included;
* ``mixing``           – weighted sampling of sources to word budgets;
* ``credentials``      – secret scan that links the parts of multipart credentials;
* ``personal_data``    – personal data by anchor expansion;
* ``reply_trees``      – reply trees formatted as one conversation per branch;
* ``token_files``      – token ids in seekable zstandard files;
* ``packing``          – token ids packed into training sequences of one length;
* ``lexical_search``   – ranked search of many queries over the corpus;
* ``merkle_manifest``  – one digest for a whole table, with proofs for single rows.
"""
