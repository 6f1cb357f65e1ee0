"""kgmill: build and maintain a knowledge graph from wiki dumps with Spark.

Layers follow the data: ``sources`` read dumps, statement files, entity JSON
and SQL dumps into DataFrames; ``operators`` turn pages into element tables,
facts, typed values and statements; ``plans`` chain operators into whole
runs; ``streaming`` keeps the graph current from an edit feed. Column-level
helpers shared by all layers live in ``functions``.
"""

__version__ = "0.1.0"
