"""Command line for the scheduled jobs, for use with ``spark-submit``.

    spark-submit -m cabmeter refresh   --trips T --store S     # ten-minute refresh of the stored summary
    spark-submit -m cabmeter exact     --trips T --store S     # exact incremental summary
    spark-submit -m cabmeter summary-stream --trips T --store S --checkpoint C
    spark-submit -m cabmeter trip-stream    --requests R --store S --checkpoint C
    spark-submit -m cabmeter ingest    --requests R --store S --batch-id B
    spark-submit -m cabmeter ingest-refresh --requests R --trips T --store S --batch-id B   # both in one job
    spark-submit -m cabmeter generate  --requests R --hotspots H --bounds B --out O
    spark-submit -m cabmeter compact   --store S             # merge the batches of closed days
    spark-submit -m cabmeter withdraw  --trips T --store S --batch-id B   # take a faulty batch out again

(``python -m cabmeter ...`` works the same in a local session.)  Paths may be
on any Hadoop-compatible file system; ``spark.checkpoint.dir`` should name
shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import asdict
from datetime import timedelta

from cabmeter.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cabmeter")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("refresh", "exact", "summary-stream"):
        job = sub.add_parser(name)
        job.add_argument("--trips", required=True, help="trip table (Parquet folder or file) or trip store; with --jdbc, a database table")
        job.add_argument("--store", required=True, help="folder of the stored summary")
        if name != "summary-stream":
            job.add_argument(
                "--safety-lag-minutes", type=float, default=5.0,
                help="leave trips this recent in a table for the next run, to catch late commits; trip stores need no lag",
            )
        if name == "refresh":
            job.add_argument("--jdbc", metavar="FILE", help="JSON file with the url and connection properties of the database that holds --trips")
            job.add_argument("--publish", metavar="TABLE", help="also replace this table of that database by the summary")
        if name == "summary-stream":
            job.add_argument("--checkpoint", required=True)
            job.add_argument("--every", default="10 minutes")
            job.add_argument("--once", action="store_true", help="process what is there and stop")
    for name in ("trip-stream", "ingest"):
        job = sub.add_parser(name)
        job.add_argument("--requests", required=True, help="ride request table")
        job.add_argument("--store", required=True, help="trip store folder")
        if name == "trip-stream":
            job.add_argument("--checkpoint", required=True)
            job.add_argument("--every", default="1 minute")
            job.add_argument("--once", action="store_true")
        else:
            job.add_argument("--batch-id", required=True)
    compact = sub.add_parser("compact")
    compact.add_argument("--store", required=True, help="trip store")
    compact.add_argument("--into", help="copy everything into this new store instead, and leave --store as it is")
    both = sub.add_parser("ingest-refresh")
    both.add_argument("--requests", required=True, help="ride request table")
    both.add_argument("--trips", required=True, help="trip store folder")
    both.add_argument("--store", required=True, help="folder of the exact summary")
    both.add_argument("--batch-id", required=True)
    withdraw = sub.add_parser("withdraw")
    withdraw.add_argument("--trips", required=True, help="trip store folder")
    withdraw.add_argument("--store", required=True, help="folder of the exact summary")
    withdraw.add_argument("--batch-id", required=True)
    gen = sub.add_parser("generate")
    gen.add_argument("--requests", required=True, help="table with request_id and requested_at")
    gen.add_argument("--hotspots", required=True)
    gen.add_argument("--bounds", required=True)
    gen.add_argument("--out", required=True)
    gen.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    if args.job == "refresh" and args.publish and not args.jdbc:
        parser.error("--publish needs --jdbc")

    spark = build_session(app_name=f"cabmeter-{args.job}")
    from cabmeter.plans import refresh
    from cabmeter.operators.route_summary import top_routes
    from cabmeter.sources.store import TripStore, is_trip_store
    from cabmeter.sources.tables import read_requests, read_trips, read_trips_jdbc

    if args.job in ("refresh", "exact"):
        lag = timedelta(minutes=args.safety_lag_minutes) if args.safety_lag_minutes else None
        if args.job == "refresh" and args.jdbc:
            properties = json.loads("\n".join(row.value for row in spark.read.text(args.jdbc, wholetext=True).collect()))
            url = properties.pop("url")
            trips = read_trips_jdbc(spark, url, args.trips, properties)
            target = (url, args.publish, properties) if args.publish else None
        else:
            trips = TripStore(spark, args.trips) if is_trip_store(spark, args.trips) else read_trips(spark, args.trips)
            target = None
        if args.job == "refresh":
            store = refresh.summary_store(spark, args.store)
            report, summary = refresh.refresh_route_summary(trips, store, jdbc_target=target, safety_lag=lag), store.read()
        else:
            job = refresh.IncrementalSummary(spark, args.store)
            report, summary = job.run(trips, safety_lag=lag), job.published()
        busiest = [row.asDict() for row in top_routes(summary).collect()]
        print(json.dumps(asdict(report) | {"busiest_routes": busiest}, default=str))
    elif args.job == "summary-stream":
        from cabmeter.streaming.jobs import start_summary_stream

        job = refresh.IncrementalSummary(spark, args.store)
        start_summary_stream(spark, args.trips, job, args.checkpoint, args.every, args.once).awaitTermination()
    elif args.job == "trip-stream":
        from cabmeter.streaming.jobs import start_trip_stream

        store = TripStore(spark, args.store)
        start_trip_stream(spark, args.requests, store, args.checkpoint, args.every, args.once).awaitTermination()
    elif args.job == "ingest":
        from cabmeter.operators.enrichment import requests_to_trips

        store = TripStore(spark, args.store)
        added = store.append(requests_to_trips(read_requests(spark, args.requests)), args.batch_id, keep_ids=True)
        print(json.dumps({"batch_id": args.batch_id, "appended": added}))
    elif args.job == "compact":
        if args.into:
            target = TripStore(spark, args.store).compact_into(args.into)
            print(json.dumps({"store": target.root, "rows": target.read().count()}))
        else:
            print(json.dumps(TripStore(spark, args.store).compact()))
    elif args.job == "withdraw":
        job, trips = refresh.IncrementalSummary(spark, args.store), TripStore(spark, args.trips)
        print(json.dumps(asdict(refresh.withdraw_batch(trips, job, args.batch_id))))
    elif args.job == "ingest-refresh":
        job, trips = refresh.IncrementalSummary(spark, args.store), TripStore(spark, args.trips)
        report = refresh.ingest_and_refresh(read_requests(spark, args.requests), trips, job, args.batch_id)
        print(json.dumps(asdict(report), default=str))
    elif args.job == "generate":
        from cabmeter.operators.synthetic import Geography, as_stored_trips, generate_trips

        geography = Geography(spark.read.parquet(args.hotspots), spark.read.parquet(args.bounds))
        ids = spark.read.parquet(args.requests).select("request_id", "requested_at")
        as_stored_trips(generate_trips(ids, geography, args.seed)).write.parquet(args.out)


if __name__ == "__main__":
    main()
