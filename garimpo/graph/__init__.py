"""Jobs on the ownership graph, which links companies through shared partners."""
