"""custlens: customer-marketing analytics on Spark.

Profile and clean a raw shopper feed, prepare model-ready tables, balance and
split them reproducibly, tune and evaluate income-class classifiers, segment
shoppers with k-means, bisecting k-means and Gaussian mixtures, and return
every evaluation as an ordinary DataFrame.

Subpackages:
    sources    declared schemas, table and CSV readers and writers
    functions  column expressions (text folding, date parsing, hashing, bins)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs, one function per named query
    streaming  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
