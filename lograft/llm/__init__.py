"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the named query that applies
it to the tables under a folder:

* ``token_counts``       - tokens per document, by byte-pair merging;
* ``repeated_text``      - removal of long strings that occur more than once;
* ``fingerprints``       - mergeable document sketches for containment;
* ``chat_format``        - chat templates that can be read back exactly;
* ``decontamination``    - benchmark passages inside documents;
* ``secret_scan``        - credentials, ranked by who else publishes them;
* ``quality_rules``      - a learned quality score made of readable rules;
* ``near_duplicates``    - classes of nearly equal documents;
* ``token_files``        - token-id files with compact document boundaries;
* ``source_mixing``      - samples that meet target shares per source;
* ``html_text``          - articles of web pages;
* ``vector_codes``       - vectors as one byte per part;
* ``fill_in_middle``     - texts rearranged for fill-in-the-middle training.

Functions defined here run in Python workers; they are shipped by value, so
executors need not have this package installed."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
