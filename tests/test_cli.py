import pytest

from fathomark import cli
from fathomark.sources.models import load_network
from tests.support import to_sorted_rows


def test_rank_sites_uses_depot_option(spark, odd_dir, tmp_path):
    options = "--table date_line --depot -179.9 10 --radius 30000 --sites 5".split()
    cli.main(["rank-sites", odd_dir, *options, "--save", str(tmp_path / "sites")])
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "sites")), ["zip"]) == [
        (3,),
        (4,),
    ]


def test_profile_clusters_selects_best_k_up_to_max_k(spark, tmp_path, capsys):
    lines = [f"{50 * (n % 3) + n / 100},0,0,0,0,{n % 2}" for n in range(30)]
    (tmp_path / "points.dat").write_text("\n".join(lines))
    cli.main(
        [
            "profile-clusters",
            f"{tmp_path}/points.dat",
            f"{tmp_path}/out",
            "--max-k",
            "4",
        ]
    )
    output_rows = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [row[3].strip() for row in output_rows] == ["best_k"] + ["3"] * 18


def test_queries_run_by_name_and_have_help_text(spark, odd_dir, capsys):
    cli.main(["query", "top_cell", odd_dir])
    assert "4448.0" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "The cell with the most detections." in capsys.readouterr().out
    assert all(query.__doc__ for query in {**cli.QUERIES, **cli.STREAMS}.values())


def test_train_infers_input_and_output_sizes_from_headers(spark, tmp_path):
    (tmp_path / "x.csv").write_text(
        "\n".join(["a,b", *(f"{n},{n % 3}" for n in range(10))])
    )
    (tmp_path / "y.csv").write_text("\n".join(["y", *map(str, range(10))]))
    paths = [str(tmp_path / name) for name in ("x.csv", "y.csv", "out")]
    cli.main(["train", *paths, *"--hidden 4 --epochs 2".split()])
    network = load_network(spark.read.parquet(f"{tmp_path}/out/network"), "trained")
    assert network.sizes == (2, 4, 1)


@pytest.mark.parametrize("options", ["--discover", "--candidate 777 12 -30"])
def test_mine_signals_measures_source_at_arbitrary_coordinates(
    spark, tmp_path, options
):
    (tmp_path / "blips.dat").write_text(
        "\n".join(f"12.4 -30.2 {3 * n} 777.4" for n in range(5))
    )
    paths = [str(tmp_path / name) for name in ("blips.dat", "out")]
    cli.main(
        ["mine-signals", *paths, *options.split(), "--save", f"{tmp_path}/summary"]
    )
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert to_sorted_rows(summary_df, ["mean_gap", "wide_a", "one_sigma_a"]) == [
        (3.0, 5, 5)
    ]
