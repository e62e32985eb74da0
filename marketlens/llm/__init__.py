"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
returns a DataFrame.  The modules share these conventions:

* a missing text is an empty text, and every input row gives a result row;
* rows that are exact repeats, or that share a ``doc_id``, are treated as
  separate rows unless an operator says otherwise;
* only the columns an operator names are read, so further columns of any name
  do no harm;
* work that is needed twice is written once under the cluster's shared
  checkpoint folder, so a lost executor costs one task and not the job.
"""
