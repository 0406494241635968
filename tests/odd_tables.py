"""Small edge-case tables for the tests. All data, including the malformed lines, is synthetic."""

import random

from tests.support import INF, NAN

_random = random.Random(7)
_LARGEST_INT = 2**31 - 1


def _sample_gaussian(mean: float, stddev: float = 0.1) -> float:
    return round(_random.gauss(mean, stddev), 6)


def _make_periodic_detections(
    ascension, declination, frequency, period, count, start=0.0
):
    return [
        (
            _sample_gaussian(ascension),
            _sample_gaussian(declination),
            start + n * period,
            _sample_gaussian(frequency),
        )
        for n in range(count)
    ]


_ZIPS = [
    (1, -71.10253, 42.36224),
    (2, -71.2, 42.4),
    (2, -71.2, 42.4),
    (3, -71.3, 42.1),
    (3, 179.9, 10.0),
    (4, -179.8, 10.1),
    (5, 0.0, 89.9),
    (6, 180.0, 89.7),
    (7, None, 42.0),
    (8, NAN, 42.0),
    (9, -71.0, 142.0),
    (10, -71.2, 42.4),
    (11, 108.89747, -42.36224),
    (-12, -71.5, 42.9),
    *(
        (20 + n, _sample_gaussian(-71.0, 0.6), _sample_gaussian(42.3, 0.5))
        for n in range(60)
    ),
]
_CODES = [None, 999, -12, *range(1, 12), *range(20, 40)]
_BUYERS = list(enumerate(_CODES * 2))
_ORDERS = [
    (n, _random.choice([None, 777, *range(len(_BUYERS))]), None) for n in range(20)
] + [
    (20 + n, n % len(_BUYERS), 1_704_067_199_000_000 + n * 10**11) for n in range(90)
]
_LINES = [
    (
        _random.randrange(120),
        _random.choice([None, 1, 2, 3]),
        _random.choice([None, -4, 0, 3, 3, 9]),
    )
    for _ in range(200)
]

_DETECTIONS = [
    *_make_periodic_detections(86.5, 68.1, 4448.0, 1.5, 60),
    *_make_periodic_detections(104.5, 111.4, 3030.7, 60.0, 30, start=1e7),
    *_make_periodic_detections(10.0, -0.1, 500.0, 61.0, 12, start=-200.0),
    *[(20.0 + n, 5.0 + n % 2, 3.0, 600.0 + n) for n in range(20)] * 3,
    *[(87.000004, 67.0, 0.00005, 4449.0)] * 2,
    (87.00001, 67.0, 7.0, 4449.0),
    (86.000005, 68.000015, 12000000.25, 4447.5),
    (0.5, -0.4, 1.0, 2.5),
    (None, 1.0, 1.0, 1.0),
    (1.0, NAN, 1.0, 1.0),
    (86.5, 68.1, INF, 4448.0),
    (1.0, 1.0, 1.0, -INF),
]
_BOXES = [
    (1, 4447.0, 4449.0, 85.0, 87.0, 67.0, 69.0),
    (2, 4447.0, 4449.0, 85.0, 87.0, 67.0, 69.0),
    (3, 3030.0, 3030.7, 103.0, 104.5, 110.0, 112.0),
    (4, 0.0, 9000.0, 0.0, 360.0, -1.0, 131.0),
    (5, 590.0, 640.0, 22.0, 24.0, 5.0, 6.0),
    (6, 601.0, 601.0, 21.0, 21.0, 6.0, 6.0),
    (7, 4449.0, 4447.0, 85.0, 87.0, 67.0, 69.0),
    (8, None, 4449.0, 85.0, 87.0, 67.0, 69.0),
    (9, -INF, INF, 85.0, 87.0, 67.0, NAN),
    (10, 7000.0, 7002.0, 1.0, 3.0, 1.0, 3.0),
    (11, 600.0, 600.20001, 20.0, 20.2, 5.0, 5.2),
    (13, 100.0, 5000.0, 86.0, 86.5, 68.0, 68.2),
    (14, 3030.0, 3031.0, -50.0, 400.0, 90.0, 111.4),
    (12, -1e9, 1e9, -1e9, 15.0, -1e9, -0.15),
]

_POINTS = [
    *(
        (3 * n, n % 3, *(_sample_gaussian(40.0 * (n % 2), 1 + dim) for dim in range(6)))
        for n in range(90)
    ),
    *((1000 + n, 7, *[0.1] * 6) for n in range(3)),
    (2000, None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
    (2001, 8, *[500.0] * 6),
    (2002, 0, None, 2.0, 3.0, 4.0, 5.0, 6.0),
    (2003, 9, 1.0, NAN, 3.0, 4.0, 5.0, 6.0),
    (2004, 1, 1.0, 2.0, 3.0, 4.0, 5.0, -INF),
    (2005, 1, *[20.0] * 6),
]

_SAMPLES = [
    *(
        (
            5 * n,
            [n / 8, _sample_gaussian(0), _sample_gaussian(1)],
            [_sample_gaussian(0, 1) for _ in range(4)],
        )
        for n in range(11)
    ),
    (100, None, [1.0] * 4),
    (101, [], None),
    (102, [1.0, None, 1.0], [1.0] * 4),
    (103, [1.0, NAN, 1.0], [1.0] * 4),
    (104, [-0.1, 1.0, 1.0], [1.0, 1.0, -INF, 1.0]),
    (105, [1.0, 1.0, 1.0], [1.0] * 3),
    (-1, [1.0, 1.0, 1.0, 1.0], [1.0] * 4),
]
_MODELS = [
    *(
        ("centres", 1, n, [coordinate] * 6, 0.0)
        for n, coordinate in enumerate([0.0, 40.0, -900.0, 450.0])
    ),
    *(
        (
            name,
            layer_no,
            unit_no,
            [_sample_gaussian(0, 1) for _ in range(n_inputs)],
            _sample_gaussian(0),
        )
        for name, hidden_size in (("deep", 6), ("medium", 5), ("small", 2))
        for layer_no, (n_inputs, n_units) in enumerate(
            [(3, hidden_size), (hidden_size, 4)], 1
        )
        for unit_no in range(n_units)
    ),
]

_LOGS = [
    *((1, "mae", epoch, _sample_gaussian(1 / epoch, 0.01)) for epoch in range(1, 70)),
    *(
        (1, "val_mae", 2 * n, 0.3 if 60 < n < 90 else _sample_gaussian(0.02, 0.001))
        for n in range(150)
    ),
    *((2, "val_mae", epoch, 0.05) for epoch in range(1, 51)),
    *((3, "val_mae", epoch, epoch / 333) for epoch in range(1, 52)),
    (1, "mae", 5, 0.9),
    (1, "mae", 6, None),
    (2, "val_mae", 51, NAN),
    (4, "mae", 1, None),
    (4, "MAE", 1, 0.1),
    (5, "mae", 1, INF),
]

_READINGS = [
    *(
        (
            1,
            scan,
            i,
            j,
            None if (i * j + scan) % 7 == 0 else _sample_gaussian(20 + i, 0.3),
        )
        for scan in (1, 4)
        for i in range(-3, 6)
        for j in range(250, 260)
    ),
    (1, 4, 2, 255, 400.0),
    (1, 4, 3, 251, NAN),
    (2, 1, 0, 0, None),
    (2, 2, 0, 0, 5.0),
    (2, 3, 0, 0, 5.01),
    (2, 3, 9, 9, INF),
    (3, 1, _LARGEST_INT, 0, 1.0),
    (3, 1, _LARGEST_INT - 1, 0, 30.0),
    (3, 1, -_LARGEST_INT - 1, 0, None),
]

_FILES = {
    (1, "blips"): ["86.5 68.1 1 4448", "", "1  2 3 4", *["86.4 68.1 4 4448.04"] * 2],
    (2, "blips"): [
        "1 2 3",
        "1 2 3 4 ",
        "1\t2 3 4",
        "NaN 2 3 4",
        "1e999 2 3 4",
        "1,5 −2 3 4",
        "",
    ],
    (3, "blips"): [
        "+.5 -2. 9223372036854775808 1E+2",
        "0x1p3 1d 1f ٣",
        "1" * 5000 + "x 2 3 4",
    ],
    (4, "blips"): [""],
    (5, "points"): ["1,2,3,4,5,6", " 1e1 , 2,3 ,4,5,-6 ", "1,2,3,4,5,6"],
    (6, "points"): ["1,2,3,4,5,6", "", "1,2,3,4,5"],
    (7, "points"): ["1,2,3,4,5,nan"],
    (8, "train_x"): ["", "t,x,y", "1,2,3", "", "4,5", "7,8,9", "1,2,3"],
    (8, "train_y"): ["1,2", "1,2", "3,4", "5,x", "7,8", ""],
    (9, "train_x"): ["t", "1", "2"],
    (9, "train_y"): ["y", "1"],
    (10, "train_x"): ["t", "1"],
    (11, "train_x"): ["t"],
    (11, "train_y"): ["y"],
    (12, "train_x"): [""],
    (12, "train_y"): ["y", "1"],
    (-13, "train_x"): ["a,b", "1e0,2"],
    (-13, "train_y"): ["c", "3"],
}

TABLES = {
    "zip_points": _ZIPS,
    "buyers": _BUYERS,
    "order_headers": _ORDERS,
    "order_details": _LINES,
    "detections": _DETECTIONS,
    "search_boxes": _BOXES,
    "space_points": _POINTS,
    "training_samples": _SAMPLES,
    "saved_models": _MODELS,
    "learning_curves": _LOGS,
    "plate_readings": _READINGS,
    "file_lines": [
        (*file_key, line_no, text)
        for file_key, lines in _FILES.items()
        for line_no, text in enumerate(lines, 1)
    ],
}
