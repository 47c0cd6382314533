"""Route JSON device events from topic tables or landing files into a warehouse.

The package is organised by role:

* ``functions``  column expressions (decode, parse, flatten, text coercion, lenient dates)
* ``operators``  DataFrame -> DataFrame steps (classify, route, cells, topic health, analytics)
* ``sources``    readers for topic tables, landing lines, commits and the mapping
* ``sinks``      warehouse, cell store and rejects writers
* ``streaming``  Structured Streaming jobs built on the same operators
* ``plans``      named jobs that read the input tables and return a result DataFrame
"""

from eventroute.session import prepare_session

__all__ = ["prepare_session"]
