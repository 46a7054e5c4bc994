-- Records of the first state of the state table in code-point order.
SELECT * FROM person_records WHERE state = (SELECT min(state) FROM state_geo)
