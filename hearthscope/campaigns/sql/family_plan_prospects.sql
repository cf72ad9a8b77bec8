WITH relatives AS (
    SELECT s.household_id, segment, leader.ifa, own.carrier, theirs.carrier AS their_carrier,
           count(DISTINCT s.ifa) AS n_devices
    FROM build_segments s
    JOIN decision_makers leader ON leader.household_id = s.household_id AND leader.ifa <> s.ifa
    JOIN current_carriers own ON own.ifa = leader.ifa
    JOIN current_carriers theirs ON theirs.ifa = s.ifa
    WHERE segment IN ('starting_family', 'nuclear_family', 'extended_family')
    GROUP BY ALL
)
SELECT household_id, segment, ifa, carrier,
       coalesce(sum(n_devices) FILTER (their_carrier = carrier), 0)::BIGINT AS n_same,
       (sum(n_devices) FILTER (their_carrier <> carrier))::BIGINT AS n_other,
       first(their_carrier ORDER BY n_devices DESC, their_carrier) FILTER (their_carrier <> carrier) AS top_rival
FROM relatives
GROUP BY household_id, segment, ifa, carrier
HAVING n_other >= 1
