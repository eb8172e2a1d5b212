import json

from cabmeter.__main__ import main
from cabmeter.session import new_work_dir


def test_refresh_then_nothing_new(spark, small_dir, capsys):
    store = new_work_dir(spark, "test-cli")
    trips = f"{small_dir}/taxi_rides.parquet"
    main(["refresh", "--trips", trips, "--store", store])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    main(["refresh", "--trips", trips, "--store", store])
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["ran"] and first["version"] == 0
    assert not second["ran"] and second["mark"] == first["mark"]


def test_ingest_commits_a_batch_once(spark, small_dir, capsys):
    store = new_work_dir(spark, "test-cli")
    requests = f"{small_dir}/ride_requests.parquet"
    main(["ingest", "--requests", requests, "--store", store, "--batch-id", "b1"])
    main(["ingest", "--requests", requests, "--store", store, "--batch-id", "b1"])
    outputs = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    assert [o["appended"] for o in outputs] == [True, False]


def test_compact_copies_a_trip_store(spark, small_dir, capsys):
    store = new_work_dir(spark, "test-cli")
    requests = f"{small_dir}/ride_requests.parquet"
    main(["ingest", "--requests", requests, "--store", store, "--batch-id", "b1"])
    main(["ingest", "--requests", requests, "--store", store, "--batch-id", "b2"])
    target = new_work_dir(spark, "test-cli")
    main(["compact", "--store", store, "--into", target])
    last = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert last["rows"] == 2 * spark.read.parquet(requests).count()


def test_trip_store_jobs(spark, small_dir, capsys):
    work = new_work_dir(spark, "test-cli-store")
    paths = ["--trips", f"{work}/trips", "--store", f"{work}/summary", "--batch-id", "first"]

    def run(*argv):
        main(list(argv))
        return json.loads(capsys.readouterr().out.strip().splitlines()[-1])

    requests = spark.read.parquet(f"{small_dir}/ride_requests.parquet").count()
    added = run("ingest-refresh", "--requests", f"{small_dir}/ride_requests.parquet", *paths)
    assert added["new_trips"] == requests and len(added["busiest_routes"]) == 5
    assert run("compact", "--store", f"{work}/trips") == {"days": 0, "batches": 0}  # today is still open
    assert run("withdraw", *paths)["rows"] == requests
    assert run("withdraw", *paths) == {"rows": 0, "routes_changed": 0}
