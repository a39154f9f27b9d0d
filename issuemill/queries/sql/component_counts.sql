SELECT project, section AS components, n_issues FROM sections
