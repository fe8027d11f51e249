SELECT * FROM (${terminal_distances}) WHERE distance < 5
