"""sheetwise: turn scanned drivers' log sheets, and the text recognised from them, into clean tables.

Every job is a DataFrame-to-DataFrame transformation, so the same code runs on a laptop session and on a
cluster. The sub-packages hold:

* ``functions``  column builders (text cleaning, dates, times, measures, declared field specs, similarity)
* ``operators``  DataFrame jobs over recognitions, documents, lexicons, lookups, exports and reports
* ``sources``    readers and writers: intake folders, recognisers, lexicon tables, JSON exports
* ``plans``      the two parsing branches (shift entries and stop visits) and the whole run
* ``streaming``  incremental intake of image files with a checkpoint
"""

__version__ = "0.1.0"
