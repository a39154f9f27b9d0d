SELECT seq, assignee, resolution, '' AS components, '' AS sprint FROM shown
