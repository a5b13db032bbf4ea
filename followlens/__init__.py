"""Social-network analytics on Spark.

Profiles, a directed follow multigraph and a page-visit log are analysed with
DataFrame plans: degree counts, top pages, inactive users, reciprocity in a
region, graph algorithms, token counts, loaders for raw comma-separated drops
and Structured Streaming jobs that keep running results.
"""

__version__ = "0.1.0"
