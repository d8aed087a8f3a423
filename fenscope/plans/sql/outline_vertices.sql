SELECT outline_name, feature_id, ring_id, generate_subscripts(ring, 1) - 1 AS vertex_seq,
       unnest(ring).x AS x, unnest(ring).y AS y
FROM (SELECT outline_name, feature_id, generate_subscripts(rings, 1) - 1 AS ring_id, unnest(rings) AS ring
      FROM boundary_features)
