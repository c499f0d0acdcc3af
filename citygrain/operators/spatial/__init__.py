"""Spatial joins as equi-joins on grid cells, planar in longitude and latitude.

* :mod:`.zones` joins any number of points or shapes to a layer of administrative zones.
* :mod:`.overlay` joins points or lines to polygons when both layers are large.
* :mod:`.nearest` finds each point's nearest site on the sphere.
* :mod:`.reach` sums the values of the sites within a radius of each point.
"""

import sys

from pyspark import cloudpickle

from citygrain.operators.spatial.nearest import with_nearest
from citygrain.operators.spatial.overlay import Overlay
from citygrain.operators.spatial.reach import with_totals_within
from citygrain.operators.spatial.zones import ZoneIndex

__all__ = ["Overlay", "ZoneIndex", "with_nearest", "with_totals_within"]

# Pickle this package by value, so executors do not need to have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
