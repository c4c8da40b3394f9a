coalesce(list_sum([${sources}]), 0)
