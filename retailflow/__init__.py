"""retailflow: Spark DataFrame jobs for a retailer's stock-clearance auctions and store siting.

Two families of operators share one set of base tables:

* auctions -- list products, accept bids in event order, cancel and settle auctions, and report
  bid history, over request logs in batch (``retailflow.operators.replay``) or as a stream
  (``retailflow.streaming``);
* site selection -- rank resellers, exclude their cities, score and gate the remaining cities and
  pick spread-out store sites (``retailflow.operators.sites``).

Every operator is a plain function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
