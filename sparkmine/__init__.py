"""sparkmine: batch data mining on Spark DataFrames.

Frequent itemsets, implicit-feedback recommendation, k-means, decision trees,
nearest neighbours, a count-based text classifier, lemmatisation, window
smoothing and weighted graph analysis, each written as DataFrame jobs that
Catalyst plans and Spark distributes.

Layout:

* ``sources``   - table readers, text-file loaders and writers
* ``functions`` - column expressions shared by the operators
* ``operators`` - the mining operators; DataFrame in, DataFrame out
* ``plans``     - named jobs over the raw tables, one function per job
* ``streaming`` - micro-batch jobs that keep tables current as rows arrive
"""

__version__ = "0.1.0"
