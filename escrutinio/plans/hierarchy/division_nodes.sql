SELECT * EXCLUDE (parent_level) FROM listed_nodes
