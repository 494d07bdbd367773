"""millrace: Spark jobs for landed call records, image rows, tagged price and
quantity records, and point-of-sale baskets.

Subpackages:

* ``functions``: column expressions shared by the parsers;
* ``sources``: the landing-table shape, line parsers with quarantine outputs,
  and sinks;
* ``operators``: DataFrame operators (histograms, call rules, joins, itemset
  counting and candidate generation, sketches);
* ``plans``: end-to-end jobs taking a session and a tables folder;
* ``streaming``: Structured Streaming versions of the main jobs.
"""
