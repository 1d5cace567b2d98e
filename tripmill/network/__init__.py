"""Graph analytics on the zone network, where nodes are zones and edges are the routes driven between them."""
