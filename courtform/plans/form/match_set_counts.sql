SELECT row_id, winner_sets, loser_sets, winner_games, loser_games, ending FROM set_counts
