SELECT * FROM outline_points
