"""DataFrame operators: pages, links and graph, PageRank, terms and index,
search, and keyed tables."""
