"""DataFrame operators: link graph, corpus counts, request logs, alerts, features, models."""
