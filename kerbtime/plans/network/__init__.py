"""Graph analysis of the stop network: connectivity, reachability and centrality."""
