"""Exact nearest-neighbour joins that avoid a cross join.

``search`` implements the joins. They use ``blocks`` to partition both sides into blocks of bounded size and to route
each query only to the blocks that may contain a match. Within a block, one task runs a search from ``kdtree``.
"""
