"""Planar geometry as Spark SQL fragments.

Each function takes and returns SQL strings, so that formulas nest inside array lambdas and stay
readable. A *vertex* is ``struct<x, y>``, a *path* or *ring* an array of vertices, an *edge*
``struct<x1, y1, x2, y2>`` and a *bbox* ``struct<west, south, east, north>``.

The predicates only compare and multiply coordinate differences. Differences between nearby
doubles are exact, so a point on a vertex or an edge is detected without any tolerance.

Spark interprets array lambdas but generates code for everything else. Use the array-based
functions for small numbers of edges, and explode into rows for large edge-to-edge comparisons.
"""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bounding_box(xs: str, ys: str) -> str:
    """Compute the bounding box of the x and y coordinate arrays."""
    return f"""named_struct(
        'west', array_min({xs}), 'south', array_min({ys}),
        'east', array_max({xs}), 'north', array_max({ys}))"""


def path_edges(path: str) -> str:
    """Return the edges of a path. A single vertex yields a zero-length edge."""
    edge_count = f"greatest(size({path}) - 1, 1)"
    endpoint_coords = (
        f"slice({path}.{axis}, {start}, {edge_count})"
        for start in (1, f"-{edge_count}")
        for axis in "xy"
    )
    return f"""CAST(arrays_zip({", ".join(endpoint_coords)})
        AS array<struct<x1: double, y1: double, x2: double, y2: double>>)"""


def multi_path_edges(paths: str) -> str:
    """Return the edges of all paths, without connecting one path to the next."""
    return f"flatten(transform({paths}, path -> {path_edges('path')}))"


def signed_area(ring: str) -> str:
    """Compute a closed ring's signed area by the trapezoid rule; positive if counter-clockwise."""
    return f"""aggregate({path_edges(ring)}, 0D,
        (twice, step) -> twice + (step.x1 + step.x2) * (step.y2 - step.y1)) / 2"""


def extent(bbox: str) -> str:
    """Return the larger of a bounding box's width and height."""
    return f"greatest({bbox}.east - {bbox}.west, {bbox}.north - {bbox}.south)"


def orientation(edge: str, x: str, y: str) -> str:
    """Compute the cross product that locates the point relative to the edge.

    The result is positive if the point is to the left, negative to the right and zero if collinear.
    """
    return (
        f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def crosses_ray(edge: str, x: str, y: str) -> str:
    """Test whether the edge crosses a ray cast east from the point."""
    return (
        f"(({edge}.y1 > {y}) != ({edge}.y2 > {y})"
        f" AND ({orientation(edge, x, y)} > 0) = ({edge}.y2 > {edge}.y1))"
    )


def on_edge(edge: str, x: str, y: str) -> str:
    """Test whether the point lies on the edge, including its endpoints."""
    return f"""({orientation(edge, x, y)} = 0
        AND {x} >= least({edge}.x1, {edge}.x2) AND {x} <= greatest({edge}.x1, {edge}.x2)
        AND {y} >= least({edge}.y1, {edge}.y2) AND {y} <= greatest({edge}.y1, {edge}.y2))"""


def contains_point(edges: str, x: str, y: str) -> str:
    """Test point-in-polygon with the even-odd rule, which handles holes and multiple shells.

    Points on the boundary may be classified as either inside or outside.
    """
    return (
        f"aggregate({edges}, false, (odd, wall) -> odd != {crosses_ray('wall', x, y)})"
    )


def spans(edge: str, axis: str, low: str | None = None, high: str | None = None) -> str:
    """Test whether the edge overlaps the range ``low`` to ``high`` on ``axis`` ("x" or "y")."""
    conditions = (
        f"({edge}.{axis}1 {op} {bound} OR {edge}.{axis}2 {op} {bound})"
        for op, bound in ((">=", low), ("<=", high))
        if bound
    )
    return f"({' AND '.join(conditions)})"


def touch(a: str, b: str) -> str:
    """Test whether two edges intersect, including endpoint contact and collinear overlap."""
    overlaps = [
        f"least({p}.{axis}1, {p}.{axis}2) <= greatest({q}.{axis}1, {q}.{axis}2)"
        for axis in "xy"
        for p, q in ((a, b), (b, a))
    ]
    straddles = [
        f"sign({orientation(p, f'{q}.x1', f'{q}.y1')}) * sign({orientation(p, f'{q}.x2', f'{q}.y2')}) <= 0"
        for p, q in ((a, b), (b, a))
    ]
    return "(" + " AND ".join(overlaps + straddles) + ")"


def any_edges_intersect(edges: str, query_edges: str) -> str:
    """Test whether any of ``edges`` intersects any of ``query_edges``.

    ``edges`` is prefiltered by the bounding box of ``query_edges``, which should be a small array.
    """
    xs, ys = (f"concat({query_edges}.{axis}1, {query_edges}.{axis}2)" for axis in "xy")
    overlaps_bbox = " AND ".join(
        (
            spans("piece", "y", "reach.south", "reach.north"),
            spans("piece", "x", "reach.west", "reach.east"),
        )
    )
    intersects = f"exists({query_edges}, other -> {touch('piece', 'other')})"
    return let(
        "reach",
        bounding_box(xs, ys),
        f"exists({edges}, piece -> {overlaps_bbox} AND {intersects})",
    )


def chain_starts(edges: str) -> str:
    """Return the first edge and every edge that does not start where the previous one ends."""
    return f"""filter({edges}, (link, i) ->
        i = 0 OR link.x1 != {edges}[i - 1].x2 OR link.y1 != {edges}[i - 1].y2)"""


def covered_fraction(segment: str, edges: str) -> str:
    """Compute the fraction of the edge ``segment`` inside or on the rings formed by ``edges``.

    The segment is split at every intersection with a ring. Each sub-segment then lies entirely
    inside, outside or on the boundary, so testing its midpoint is sufficient.
    """
    dx = f"({segment}.x2 - {segment}.x1)"
    dy = f"({segment}.y2 - {segment}.y1)"
    start_orientation = orientation("hit", f"{segment}.x1", f"{segment}.y1")
    end_orientation = orientation("hit", f"{segment}.x2", f"{segment}.y2")
    # A crossing has one position along the segment; a collinear edge has one per endpoint.
    positions = (f"""coalesce(crossing, try_divide(
            (hit.x{end} - {segment}.x1) * {dx} + (hit.y{end} - {segment}.y1) * {dy},
            pow({dx}, 2) + pow({dy}, 2)))""" for end in "12")
    intersection = let(
        "crossing",
        let(
            "start", start_orientation, f"try_divide(start, start - {end_orientation})"
        ),
        f"sort_array(transform(array({', '.join(positions)}), t -> least(1D, greatest(0D, t))))",
    )
    intersections = f"transform(filter({edges}, hit -> {touch(segment, 'hit')}), hit -> {intersection})"
    split_positions = "sort_array(concat(array(0D, 1D), flatten(contacts)))"
    is_covered = let(
        "middle",
        "(cuts[i - 1] + cuts[i]) / 2",
        "exists(contacts, contact -> contact[0] <= middle AND middle <= contact[1]) OR "
        + contains_point(
            edges, f"({segment}.x1 + middle * {dx})", f"({segment}.y1 + middle * {dy})"
        ),
    )
    fraction = f"""aggregate(sequence(1, size(cuts) - 1), 0D, (fraction, i) ->
        fraction + IF(cuts[i] > cuts[i - 1] AND {is_covered}, cuts[i] - cuts[i - 1], 0D))"""
    return let("contacts", intersections, let("cuts", split_positions, fraction))
