"""List the command-line jobs of the package."""

JOBS = {
    "quarry.plans.visits": "top visitors, visitees and pairs of a visitor log CSV, as ranked text folders",
    "quarry.plans.visit_load": "merge a release of the visitor log into a typed table",
    "quarry.plans.links": "pages with no outlinks and no inlinks from title and adjacency listings",
    "quarry.streaming.audit": "audit commands counted per 100-second batch from a broker topic",
    "quarry.streaming.publishing": "audit records of one topic published to another",
    "quarry.streaming.topics": "one topic's message values, read by several readers of one consumer group",
    "quarry.streaming.generator": "random digit messages published to a topic at a set rate",
    "quarry.streaming.access": "all-time and per-window access-log report from a folder or socket",
}


def main() -> None:
    print("Run a job with: python -m <module> --help")
    for module, purpose in JOBS.items():
        print(f"  {module:28} {purpose}")


if __name__ == "__main__":
    main()
