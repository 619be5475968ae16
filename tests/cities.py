"""Small city datasets for tests. All names, records and corrupted payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geopanel.sources.tables import CASE_FIELDS, PERMIT_FIELDS

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})
ARROW_SCHEMAS = {
    "service_requests": {"row_id": _LONG, **dict.fromkeys(CASE_FIELDS, _TEXT)},
    "film_permits": {"row_id": _LONG, **dict.fromkeys(PERMIT_FIELDS, _TEXT)},
    "feed_pages": {
        "fetch_id": _LONG,
        "pull_id": _LONG,
        "resource": _TEXT,
        "page_offset": _LONG,
        "page_size": _INT,
        "http_status": _INT,
        "fetched_at": pa.timestamp("us"),
        "body": _TEXT,
    },
    "street_altnames": dict.fromkeys(
        ["pdir", "sname", "stype", "sdir", "street"], _TEXT
    ),
    "street_nodes": {"nodeid": _LONG, "shape": _POINT_TYPE},
    "node_stnames": {"nodeid": _TEXT, "stname": _TEXT},
    "tax_blocks": {
        "ord": _LONG,
        "boro": _INT,
        "block": _LONG,
        "boro_cd": _LONG,
        "geometry": _TEXT,
    },
    "district_files": {"file_id": _LONG, "body": _TEXT},
    "street_edges": {
        **dict.fromkeys(["edge_id", "from_node", "to_node"], _LONG),
        "stname": _TEXT,
        "line": pa.list_(_POINT_TYPE),
    },
    "tax_map_files": {"file_id": _LONG, "body": _TEXT},
    "intersection_files": {"file_id": _LONG, "body": _TEXT},
}


def write_city(output_dir: Path, **tables: list) -> str:
    """Write each table to Parquet from dict or tuple rows; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in ARROW_SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(fields, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_box(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon(*rings) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_multipolygon(*polygons) -> str:
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})


def make_district_collection(
    *districts, crs="urn:ogc:def:crs:EPSG::2263", **json_options
) -> str:
    """Serialize ``(boro_cd, borough, geometry)`` tuples as a GeoJSON FeatureCollection."""
    features = [
        {
            "type": "Feature",
            "properties": {"boro_cd": code, "borough": borough, "checked": True},
            "geometry": geometry and json.loads(geometry),
        }
        for code, borough, geometry in districts
    ]
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    return json.dumps(
        {"features": features, "type": "FeatureCollection", **crs_member},
        **json_options,
    )


def feature(geometry: dict | None, **properties) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def make_intersection(streets, *coordinates) -> dict:
    return feature({"type": "Point", "coordinates": coordinates}, streets=streets)


def make_feature_file(features: list, **members) -> str:
    return json.dumps({"type": "FeatureCollection", "features": features, **members})


def make_case(row_id, created, x, y, **fields) -> dict:
    return {
        "row_id": row_id,
        "unique_key": f"c{row_id}",
        "created_date": created,
        "agency": "NYPD",
        "complaint_type": "Noise",
        "x_coordinate_state_plane": None if x is None else str(x),
        "y_coordinate_state_plane": None if y is None else str(y),
        **fields,
    }


def make_permit(row_id, start, end, held, **fields) -> dict:
    times = {"startdatetime": start, "enddatetime": end}
    return {
        "row_id": row_id,
        "eventid": f"p{row_id}",
        **times,
        "parkingheld": held,
        **fields,
    }


def fetch(
    fetch_id, pull_id, offset, body, page_size=2, status=200, resource="cases"
) -> tuple:
    """Build a ``feed_pages`` row for an API response. A list body is serialized to JSON."""
    if isinstance(body, list):
        body = json.dumps(
            [{k: v for k, v in row.items() if k != "row_id"} for row in body]
        )
    return (
        fetch_id,
        pull_id,
        resource,
        offset,
        page_size,
        status,
        datetime(2023, 12, 1),
        body,
    )


def tiny_city() -> dict:
    """Build a dataset small enough to compute the expected panel by hand."""
    streets = {
        1: ["A ST", "1 AVE"],
        2: ["2 AVE", "A ST"],
        3: ["A ST", "3 AVE"],
        4: ["A ST", "1 AVE"],
        5: ["A ST", "4 AVE", "CITY BNDY"],
        6: ["A ST"],
    }
    coords = [(0, 150), (300, 150), (700, 150), (9000, 9000), (800, 150), (900, 150)]
    full_suffixes = {"ST": "STREET", "AVE": "AVENUE", "BNDY": "BOUNDARY"}
    short_names = sorted(
        {tuple(name.split()) for names in streets.values() for name in names}
    )
    segment1, segment2, segment3 = (
        f"A STREET between {n} AVENUE and {n + 1} AVENUE" for n in (1, 2, 3)
    )
    day1, day2, day3 = (f"2023-08-0{day}T10:00:00" for day in (1, 2, 3))
    return {
        "street_altnames": [
            (None, n, suffix, None, f"{n} {full_suffixes[suffix]}")
            for n, suffix in short_names
        ],
        "street_nodes": [
            (node, {"x": x, "y": y}) for node, (x, y) in zip(streets, coords)
        ],
        "node_stnames": [
            (f"{node:07d}", name) for node in streets for name in streets[node]
        ],
        "tax_blocks": [
            (0, 1, 1, None, make_polygon(make_box(0, 0, 100, 100))),
            (1, 1, 1, 101, make_polygon(make_box(100, 0, 200, 100))),
            (2, 1, 2, 101, make_polygon(make_box(500, 0, 600, 100))),
            (3, 1, 3, None, make_polygon(make_box(0, 200, 100, 300))),
            (
                4,
                2,
                1,
                201,
                make_polygon(
                    make_box(2000, 0, 3000, 1000), make_box(2200, 200, 2800, 800)
                ),
            ),
            (
                5,
                2,
                2,
                201,
                make_multipolygon(
                    [make_box(4000, 0, 4100, 100)], [make_box(4200, 0, 4300, 100)]
                ),
            ),
            (
                6,
                3,
                1,
                301,
                make_polygon([[6000, 0], [7000, 0], [6000, 1000], [6000, 0]]),
            ),
        ],
        "film_permits": [
            make_permit(
                1,
                "2023-08-01T22:00:00",
                "2023-08-02T02:00:00",
                f"{segment1},  {segment2}",
            ),
            make_permit(2, day3, day3, segment1),
            make_permit(3, day2, day2, f"{segment2}, {segment3}"),
            make_permit(4, "2023-07-31T08:00:00", day2, f"{segment1}, {segment2}"),
        ],
        "service_requests": [
            make_case(1, day1, 350, 50),
            make_case(2, "2023-08-03T23:59:59", 50, 50),
            make_case(3, day2, 2500, 500),
            make_case(4, day2, 2300, 500),
            make_case(5, day1, 4150, 50),
            make_case(6, day2, 800, 50),
            make_case(7, day2, 750, 250),
            make_case(8, day1, 6600, 600),
            make_case(9, day2, 6800, 800),
            make_case(10, day3, 6250, 250),
            make_case(11, day1, None, None),
            make_case(12, day1, 50, 50, agency="HPD"),
            make_case(13, day1, 50, 50, complaint_type="Encampment"),
            make_case(14, day1, 50, 50, complaint_type=None),
            make_case(15, "2023-08-04T00:00:00", 50, 50),
        ],
    }


def awkward_city() -> dict:
    """Build a grid around the origin with frequent exact ties, edge cases and malformed rows."""
    rng = random.Random(7)
    cases = _make_messy_cases(rng)
    permits = _make_messy_permits(rng)
    return {
        **_make_messy_streets(),
        **_make_messy_maps(),
        **_make_messy_map_files(),
        "street_edges": _make_messy_edges(),
        "service_requests": cases,
        "film_permits": permits,
        "feed_pages": _make_messy_pages(cases, permits),
    }


_GRID = [(i, j) for i in range(-2, 4) for j in range(-2, 4)]
# Synthetic, deliberately malformed timestamps.
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-09-31T10:00:00",
    "2023-09-01T24:00:00",
    "2023-09-01T10:00:00Z",
    "2023-09-01T10:00:00\n",
    " 2023-09-01T10:00:00",
    "2023-09-01T10:00:00.1234567",
    "2023-09-01",
    "2023-9-1 10:00:00",
]


def _make_messy_streets() -> dict:
    nodes = [(n, {"x": 400 * i, "y": 300 * j}) for n, (i, j) in enumerate(_GRID, 10)]
    node_names = [(f"{n:07d}", f"{i} AVE  ") for n, (i, _) in enumerate(_GRID, 10)]
    node_names += [(f" {n}.0", f"W {j} ST") for n, (_, j) in enumerate(_GRID, 10)]
    alt_names = [(None, str(i), "AVE", None, f"{i} AVENUE") for i, _ in _GRID]
    alt_names += [("W", str(j), "ST", None, f"WEST {j} STREET") for _, j in _GRID]
    alt_names += [
        (None, f"LINK {k // 2}", None, None, f"ALIAS {(k + 1) // 2}") for k in range(40)
    ]
    alt_names += [
        (None, "1", "AVE", None, 'RUE "ÉTÉ"'),
        (None, "2", "AVE", None, None),
        ("", "3", "AVE", "", "PADDED AVENUE"),
        (None, None, None, None, "NAMELESS"),
        (None, None, None, None, ""),
        (None, "CITY", "BNDY", None, "CITY BOUNDARY"),
        (None, "OLD", "SHORE", None, "Old Shoreline"),
    ]
    nodes += [
        (1, {"x": 9000, "y": 9000}),
        (2, {"x": math.nan, "y": 5}),
        (3, None),
        (4, {"x": 50, "y": 50}),
        (-5, {"x": 400, "y": 300}),
        (6, {"x": math.inf, "y": None}),
    ]
    node_names += [
        (str(node), name) for node in (1, 2, 3) for name in ("0 AVE", "W 1 ST")
    ]
    node_names += [
        ("-5", "OLD SHORE"),
        ("-0.5e1", "OLD SHORE"),
        ("12", "CITY BNDY"),
        ("20", "  "),
        ("21", "-1 AVE"),
        ("22.5", "0 AVE"),
        ("23", "0 AVE\t"),
        ("24", None),
        ("N/A", "0 AVE"),
        (None, "0 ave"),
        ("777", "0 AVE"),
    ]
    return {
        "street_altnames": alt_names,
        "street_nodes": nodes,
        "node_stnames": node_names,
    }


def _make_messy_maps() -> dict:
    def make_block_polygon(i, j):
        return make_polygon(
            make_box(400 * i + 50, 300 * j + 50, 400 * i + 350, 300 * j + 250)
        )

    features = [
        (1 + (i > 0), n, 10 + (i > 0) + 2 * (j > 0), make_block_polygon(i, j))
        for n, (i, j) in enumerate(_GRID)
    ]
    ring_with_z = [
        [900, 1400, 7],
        [1300, 1400, 8],
        [1300, 1400],
        [900, 1700],
        [900, 1400],
    ]
    square = make_box(0, 0, 10, 10)
    features += [
        (1, 14, 99, make_block_polygon(0, 0)),
        (1, 14, None, make_block_polygon(0, 0)),
        (None, 1, 10, make_block_polygon(1, 1)),
        (2, None, 10, make_block_polygon(1, 1)),
        (3, 1, None, make_polygon(make_box(-1200, -600, -850, 1200))),
        (
            3,
            2,
            30,
            make_polygon(
                make_box(1600, -600, 3600, 1400), make_box(2200, 0, 3000, 800)[::-1]
            ),
        ),
        (3, 3, 30, make_polygon(make_box(1850, 300, 1900, 350))),
        (3, 4, 30, make_polygon(make_box(2550, 350, 2650, 450))),
        (
            4,
            1,
            40,
            make_polygon([[0, 1400], [800, 2000], [800, 1400], [0, 2000], [0, 1400]]),
        ),
        (
            4,
            2,
            40,
            make_multipolygon(
                [make_box(-900, 1300, -100, 2100)], [make_box(-900, 1300, -100, 2100)]
            ),
        ),
        (4, 3, 41, make_polygon(ring_with_z)),
        (5, 1, 50, make_polygon([[-4e8, -900], [4e8, -900], [0, -4e8], [-4e8, -900]])),
        (5, 2, 50, None),
        (5, 3, 50, make_polygon(square[:-1])),
        (5, 4, 50, make_polygon(square)[:-9]),
        (5, 5, 50, make_polygon(square) + " and more"),
        (5, 6, 50, make_multipolygon([square], [])),
        (5, 7, 50, make_polygon([[0, 0], [1, None], [1, 1], [0, 0]])),
        (5, 8, 50, make_polygon([[0, 0], [1], [1, 1], [0, 0]])),
        (5, 9, 50, make_polygon([[0, 0], [1, 1], [0, 0]])),
        (5, 10, 50, '{"type": "Point", "coordinates": [0, 0]}'),
        (5, 11, 50, make_polygon()),
        (5, 12, 50, make_polygon(square) + ',"properties":{}'),
    ]
    west = (10, "West End", make_polygon(make_box(-800, -600, 450, 1200)))
    east = (
        "11",
        " east side",
        make_polygon(make_box(450, -600, 1600, 1200), make_box(800, 0, 1200, 300)),
    )
    files = [
        make_district_collection(
            west, west, (12.0, "West End", None), (12.5, None, make_polygon(square))
        ),
        make_district_collection(
            east,
            (9.0, "Far", make_polygon(make_box(8000, 8000, 8800, 9500))),
            crs=None,
            indent=2,
        ),
        make_district_collection(
            (1, "Degrees", make_polygon(make_box(-900, -900, 900, 900))),
            crs="OGC:1.3:CRS84",
        ),
        make_district_collection(),
        make_district_collection(west)[:-30],
        '{"type": "Feature"}',
        "[]",
        "",
        None,
    ]
    return {
        "tax_blocks": [(1000 - n, *feature) for n, feature in enumerate(features)],
        "district_files": list(enumerate(files)),
    }


def _make_messy_map_files() -> dict:
    blocks = [
        feature(
            json.loads(geometry),
            BORO=boro,
            BLOCK=f"{block}.0",
            boro_cd=code,
            note='"]},[{\\',
        )
        for _, boro, block, code, geometry in _make_messy_maps()["tax_blocks"][:47]
    ]
    messy_blocks = [
        feature(None, BORO=1, BLOCK=0.5, boro_cd="N/A"),
        feature(None, BORO=2**40, boro=1),
    ]
    messy_blocks += [
        {"properties": None, "geometry": blocks[0]["geometry"]},
        feature(None, BORO=1, BLOCK=3, boro_cd=7),
    ]
    intersections = [
        make_intersection([f"{i} AVENUE", f"WEST {j} STREET"], 400 * i, 300 * j)
        for i, j in _GRID
    ]
    messy_intersections = [
        make_intersection(
            ["0 AVENUE", "WEST 0 STREET", "0 AVENUE", None, 'RUE "ÉTÉ"'],
            5.5,
            -5,
            "high",
        ),
        make_intersection(["1 AVENUE", "WEST 0 STREET"], "400", 0),
        make_intersection(["1 AVENUE", "WEST 0 STREET"], 400, None),
        make_intersection("1 AVENUE", 0, 0),
        make_intersection(None, 0, 0),
        feature({"type": "MultiPoint", "coordinates": [0, 0]}, streets=["A", "B"]),
        feature(None, streets=["A", "B"]),
    ]

    def make_files(features: list, messy_features: list) -> list:
        geographic_crs = {"type": "name", "properties": {"name": "OGC:1.3:CRS84"}}
        # Synthetic, deliberately corrupted file bodies.
        invalid_bodies = [
            None,
            "",
            make_feature_file(features)[:-1],
            make_feature_file(features).replace("null", "nul") + "{",
        ]
        invalid_bodies += [
            make_feature_file(features, crs=geographic_crs),
            json.dumps(features[0]),
        ]
        indented = json.dumps(
            {"bbox": [0, 1], **json.loads(make_feature_file(messy_features))}, indent=1
        )
        return [
            *enumerate(invalid_bodies),
            (2**62, make_feature_file(features)),
            (-4, indented),
            (9, make_feature_file([])),
        ]

    return {
        "tax_map_files": make_files(blocks, messy_blocks),
        "intersection_files": make_files(intersections * 2, messy_intersections),
    }


def _make_messy_edges() -> list:
    node_ids = {position: node_id for node_id, position in enumerate(_GRID, 10)}
    edges = [
        (node_ids[i, j], node_ids[k, m], name, [(400 * i, 300 * j), (400 * k, 300 * m)])
        for i, j in _GRID
        for (k, m), name in (((i + 1, j), f" W {j} ST "), ((i, j + 1), f"{i} AVE"))
        if (k, m) in node_ids and (i + 2 * k + 5 * j + m) % 9 != 4
    ]
    src = node_ids[0, 0]
    dst = node_ids[1, 0]
    straight_line = [(0, 0), (400, 0)]
    edges += [
        (dst, src, "W 0 ST", straight_line),
        (src, 900, "W 0 ST", [(0, 0), (150, 0)]),
        (900, dst, "W 0 ST", [(150, 0), (150, 0), (400, 0)]),
        (src, dst, None, [(0, 0), (200, -500), (400, 0)]),
        (src, src, "W 0 ST", [(0, 0), (0, 0)]),
        (src, None, "W 0 ST", straight_line),
        (src, dst, "W 0 ST", [(0, 0)]),
        (src, dst, "W 0 ST", [(0, 0), (math.nan, 0)]),
        (src, dst, "W 0 ST", [(0, 0), (1, None)]),
    ]
    for j in range(-2, 4):
        bent_line = [(-800, 300 * j), (-600, 300 * j + 700), (-400, 300 * j)]
        edges = [
            edge for edge in edges if edge[:2] != (node_ids[-2, j], node_ids[-1, j])
        ]
        edges.append((node_ids[-2, j], node_ids[-1, j], f"W {j} ST", bent_line))
    rows = [(*edge[:3], [{"x": x, "y": y} for x, y in edge[3]]) for edge in edges]
    return [(50 - n, *row) for n, row in enumerate([*rows, (src, dst, "W 0 ST", None)])]


def _random_timestamp(rng: random.Random, days: int = 100) -> datetime:
    day = datetime(2023, 7, 28) + timedelta(days=rng.randrange(days))
    return day.replace(hour=rng.randrange(24))


def _make_messy_cases(rng: random.Random) -> list:
    rows = []
    complaint_types = ["Noise", "Litter"] * 4 + ["ENCAMPMENT", "Encampment", None]
    for n in range(2400):
        is_hotspot = n % 3 == 0
        created = _random_timestamp(rng, 30 if is_hotspot and n % 2 else 100)
        created += timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))
        closed = created + timedelta(seconds=rng.choice([-0.5, 0, 90.5, 8e4, 9e6]))
        coords = (
            (200, 0)
            if is_hotspot
            else (50 * rng.randint(-26, 64), 50 * rng.randint(-24, 44))
        )
        fields = {
            "unique_key": rng.choice([f"c{n}"] * 8 + [f"c{n // 2}", "busy", None]),
            "closed_date": rng.choice(
                [closed.isoformat(" "), closed.isoformat(), None, "open"]
            ),
            "agency": rng.choice(["NYPD", "DOT", "DSNY"] * 4 + [" nypd", "é", None]),
            "complaint_type": rng.choice(complaint_types),
        }
        rows.append(make_case(7 * n - 500, created.isoformat(), *coords, **fields))
    timestamp = "2023-09-01T10:00:00"
    raw_numbers = ["", "NaN", "Infinity", "1,000", "1e999", "5d", "\t5"]
    raw_numbers += [" +2.5e2 ", ".5", "5.", "-0", "1e15"]
    rows += [
        make_case(10**12 + n, timestamp, x, 0)
        for n, x in enumerate([None, 0, *raw_numbers])
    ]
    rows += [
        make_case(2**62 + n, created, 0, 0)
        for n, created in enumerate(_INVALID_TIMESTAMPS)
    ]
    rows += [
        make_case(
            -(2**62), "2023-03-12T02:30:00", 0, 0, closed_date="2023-11-05T01:30:00"
        )
    ]
    rows += rng.sample(rows, 100)
    return rng.sample(rows, len(rows))


def _make_messy_permits(rng: random.Random) -> list:
    def generate_segment():
        i, j = rng.choice([(0, 0), rng.choice(_GRID), rng.choice(_GRID)])
        return rng.choice(
            [f"WEST {j} STREET between {i} AVENUE and {i + 1} AVENUE"] * 6
            + [f"{i}\tAVENUE  between WEST {j + 1} STREET and WEST {j}\x1fSTREET\n"] * 3
            + [f'w {j} st Between {i} Ave and rue "été"', rng.choice(messy_segments)]
        )

    messy_segments = [
        "",
        "between and",
        "WEST 0 STREET between Grand Street and 1 AVENUE",
        "SAND AND SEA BETWEEN AND",
        "A between B between C and D",
        "WEST 0 STRET between 0 AVENEU and DEAD END",
        "-1 AVENUE between -1 AVENUE and",
        "Old Shoreline between Old Shoreline and Old Shoreline",
        'RUE "ÉTÉ"betweenWEST 2 STREETand1 AVENUE',
    ]
    rows = []
    for n in range(160):
        start = _random_timestamp(rng)
        end = start + timedelta(
            hours=rng.choice([-30, -1, 0, 2, 8, 8, 24, 24.0001, 70, 500])
        )
        fields = {
            "eventid": rng.choice([f"p{n}"] * 5 + [f"p{n // 2}", "busy", None]),
            "borough": rng.choice(["WEST END ", "East Side", "Far", None]),
            "category": rng.choice(["Series", "Advert", None]),
            "subcategoryname": rng.choice(["Pilot", None]),
        }
        held = ",".join(generate_segment() for _ in range(rng.randint(1, 4)))
        rows.append(
            make_permit(3 * n, start.isoformat(), end.isoformat(), held, **fields)
        )
    timestamp = "2023-09-01T10:00:00"
    rows += [
        make_permit(1000 + n, invalid_start, timestamp, generate_segment())
        for n, invalid_start in enumerate(_INVALID_TIMESTAMPS)
    ]
    rows += [
        make_permit(2000, timestamp, timestamp, ",".join(messy_segments)),
        make_permit(2001, timestamp, timestamp, " "),
    ]
    held_versions = [None, None, "A", "A", None]
    rows += [
        make_permit(3000 + n, timestamp, timestamp, held, eventid="back")
        for n, held in enumerate(held_versions)
    ]
    rows += [make_permit(4000 + n, None, None, None, eventid="blank") for n in range(2)]
    rows += rng.sample(rows, 12)
    return rng.sample(rows, len(rows))


def _make_messy_pages(cases: list, permits: list) -> list:
    updated_cases = [
        {**row, "x_coordinate_state_plane": "-300", "channel": None}
        for row in cases[:30]
    ]
    new_cases = [
        make_case(90_000 + n, "2023-08-09 01:02:03", 100, 100, descriptor='"é"\n')
        for n in range(3)
    ]
    responses = [
        (1, 0, updated_cases[:2]),
        (1, 0, updated_cases[2:4]),
        (1, 0, "[]", 2, 500),
        (1, 2, [*updated_cases[4:], *cases[30:40]]),
        (1, 4, [{"audit": {"unique_key": 1}}, new_cases[0]]),
        (1, 6, " [ ] "),
        (1, 8, new_cases[1:]),
        (1, 0, new_cases[1:2], 5),
        (2, 0, cases[40:42]),
        (2, 3, cases[42:43]),
        (2, 4, cases[43:44]),
        (2, -2, []),
        (2, 2**63 - 2, cases[44:46]),
        (3, 0, [], 0),
        (3, 0, [], -1),
        (5, 0, permits[:20], 20, 200, "permits"),
        (5, 0, permits[:20], 20, 200, "permits"),
        (5, 20, "<html>", 20, 503, "permits"),
        (5, 0, [{}], 2, 200, "other"),
    ]
    # Synthetic, deliberately corrupted response bodies.
    invalid_bodies = [
        None,
        "",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        "[{}] junk",
        "[{'a': 1}]",
        '[{"a": "b',
    ]
    invalid_bodies += ['[{"a":"1"}],"meta":{"n":1}', '[{}],"closed":true} junk']
    responses += [(4, 0, body) for body in invalid_bodies]
    return [fetch(fetch_id, *response) for fetch_id, response in enumerate(responses)]


CITY_BUILDERS = {"tiny": tiny_city, "awkward": awkward_city, "empty": dict}
